"""Column expression helpers. All run in the JVM except those in ``batched``."""
