"""Jobs and queries that apply operators to the input tables using the business rules in `policy`.

Each takes a SparkSession and the input directory and returns its main result. Jobs that write
also take `output_dir`, where all their tables are published together (see
`changeflow.sources.output`); if omitted, they write to a temporary directory on shared storage.
"""
