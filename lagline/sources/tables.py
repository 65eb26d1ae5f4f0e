"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_sales": """
        id bigint, sale_date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion string""",
    "forecast_requests": "id bigint, sale_date date, store_nbr bigint, item_nbr bigint, onpromotion string",
    "catalog_items": "item_nbr bigint, family string, item_class int, perishable int",
    "store_sites": "store_nbr bigint, city string, province string, store_type string, store_cluster int",
    "holiday_events": "holiday_date date, extent string, title string, transferred string",
    "meter_readings": """
        reading_id bigint, meter_id bigint, ts timestamp_ntz, appliances double, temperature double""",
    "policy_steps": """
        run_id bigint, step bigint, ts timestamp_ntz, env_name string, observation array<float>, action int,
        action_vector array<float>, reward double, done boolean""",
    "game_steps": """
        run_id bigint, step bigint, ts timestamp_ntz, ram binary, screen binary, action int, reward double,
        lives int, done boolean""",
    "expert_steps": """
        rollout_id bigint, step bigint, task string, observation array<float>, action array<float>,
        reward double""",
    "run_files": "run_id bigint, file_name string, experiment string, content string",
    "digit_images": "image_id bigint, split string, label int, pixels binary",
    "model_weights": """
        model_name string, train_step bigint, tensor string, shape array<int>, weights array<float>""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(input_dir)
