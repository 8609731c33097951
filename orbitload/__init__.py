"""orbitload: incremental ingestion of near-Earth-object data on Spark.

Raw answers of two web services (a daily close-approach feed and a paged
object catalogue) land as JSON text. orbitload validates and flattens them
with Spark's JSON functions, drops records whose key is already staged,
stamps the rest with run lineage and appends them to staging tables, while a
parameter table and a run ledger make every load resumable and auditable.
Reports over landing, staging and control tables round it off.

Sub-packages:

* ``functions``  - column expressions (number checks, message truncation, windows)
* ``sources``    - reading landed responses, JDBC, HTTP fetch, managed tables
* ``operators``  - DataFrame -> DataFrame transforms (flatten, anti-join, control, reports)
* ``plans``      - the load jobs that write (feed, catalogue, nightly, JDBC)
* ``streaming``  - the same loads and monitors as restartable Structured Streaming queries
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
