"""End-to-end jobs that read source tables and produce a result.

Each job is a function that takes a Spark session and ``data`` (see ``metricloom.sources.tables.read_table``), with
options as keyword arguments. Jobs that write tables put them in the ``output`` folder, which defaults to a new
folder under ``spark.checkpoint.dir``. Jobs expressible in plain SQL have a reference query in ``sql/<job>.sql``.
"""

from importlib.resources import files


def statement(job_name: str) -> str:
    """Return the DuckDB reference query for a job run with its default arguments."""
    return (files(__name__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
