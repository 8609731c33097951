"""Parse each landed answer once and keep the result.

Every job that reads raw answers pays for parsing JSON. ``refine_feed`` and
``refine_browse`` parse only the answers not refined before (an anti-join on
``response_id`` against the refined table, reading its key column alone) and
append the parsed rows, with reasons. Loads then read those tables
(``load_feed(..., refined=...)``, ``load_catalog(..., refined=...)``) instead
of raw bodies, so a nightly run parses one night of answers, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.operators.incremental import anti_join
from orbitload.operators.parse import browse_documents, browse_elements
from orbitload.plans.feed_load import parsed_elements
from orbitload.sources.tables import Warehouse

REFINED = "feed_elements"
FEED_ANSWERS = "feed_answers"
BROWSE_ANSWERS = "browse_answers"
BROWSE_OBJECTS = "browse_objects"
ANSWER_COLUMNS = ["response_id", "run_id", "page_requested", "requested_at", "landed_at", "http_status",
                  "page_number", "total_pages", "response_reason"]
OBJECT_COLUMNS = ["response_id", "landed_at", "page_requested", "position", "page", "id", "name",
                  "absolute_magnitude_h", "is_potentially_hazardous", "est_diameter_min", "est_diameter_max",
                  "n_close_approaches", "reason"]


def refine_feed(warehouse: Warehouse, feed_responses: DataFrame, table: str = REFINED) -> int:
    """Append the parsed elements of not-yet-refined answers; return how many
    answers were refined. Running it again with nothing new adds nothing."""
    new = _unrefined(warehouse, feed_responses, FEED_ANSWERS)
    answers = new.select("response_id").distinct()
    n = answers.count()
    if n:
        elements = parsed_elements(new)
        if warehouse.exists(table):
            # What an interrupted run has stored of these answers is not stored again.
            elements = anti_join(elements, warehouse.read(table), ["response_id", "day", "position"])
        _store(warehouse, table, elements)
        _store(warehouse, FEED_ANSWERS, answers)
    return n


def _unrefined(warehouse: Warehouse, responses: DataFrame, table: str) -> DataFrame:
    if not warehouse.exists(table):
        return responses
    done = warehouse.read(table).select(F.col("response_id").alias("_done_id"))
    return responses.join(done, responses["response_id"] == done["_done_id"], "left_anti")


def _store(warehouse: Warehouse, table: str, frame: DataFrame) -> None:
    if warehouse.exists(table):
        warehouse.append(table, frame)
    else:
        warehouse.create(table, frame)


def refine_browse(warehouse: Warehouse, browse_responses: DataFrame) -> int:
    """Parse not-yet-refined catalogue answers once: one row per answer
    (``browse_answers``: page metadata and rejection reason) and one per
    object of usable answers (``browse_objects``: fields and reason). Objects
    are stored before answers, so an interrupted run is simply repeated."""
    documents = browse_documents(_unrefined(warehouse, browse_responses, BROWSE_ANSWERS)).persist()
    try:
        answers = documents.select(*ANSWER_COLUMNS).distinct()
        n = answers.count()
        if n:
            objects = browse_elements(documents).select(*OBJECT_COLUMNS).distinct()
            if warehouse.exists(BROWSE_OBJECTS):
                objects = anti_join(objects, warehouse.read(BROWSE_OBJECTS), ["response_id", "position"])
            _store(warehouse, BROWSE_OBJECTS, objects)
            _store(warehouse, BROWSE_ANSWERS, answers)
        return n
    finally:
        documents.unpersist()
