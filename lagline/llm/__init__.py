"""Text corpus preprocessing for training: filtering, deduplication, redaction, mixing and tokenising.

Operators accept any DataFrame with ``doc_id`` (integer) and ``text`` columns, and follow these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Per-document operators return a result for every input row, regardless of its id. They pass other columns
  through, overwriting any that share a name with an output column.
* Operators that compare or order documents return one row per id and ignore other columns. Rows with a null id
  are dropped, and duplicate ids are resolved by keeping the row whose text sorts last.
"""
