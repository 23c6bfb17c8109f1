"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the stored tables of
``data_dir`` and returns a DataFrame; the DataFrame-level functions beside them do the work and
can be reused on any input of the same shape. Reference SQL constants (``*_SQL``) state the same
results over views named after the tables and are used by the tests."""
