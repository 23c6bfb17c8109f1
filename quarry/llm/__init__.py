"""Operators that prepare text for training language models: personal data, exact and near
copies, repeated passages, benchmark leaks, licence notices, toxicity, language-model scores,
chat formatting, byte-level tokens, draws by likeness to a target, prefix tries and packing.

Each module holds one operator with its own general interface, and a thin job
``(spark, data_dir)`` that runs it over a whole stored table. Texts may be null (they count as
empty), ids may be null or repeated, and columns that a job does not name are ignored.
"""
