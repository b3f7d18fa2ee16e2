"""Parse raw pages of the grade feed into typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.jsontext import with_strict_json
from perkmill.functions.text import parse_integer
from perkmill.functions.times import parse_date, parse_instant, instant_to_ntz
from perkmill.operators.keyed import first_per_key
from perkmill.plans.barriers import with_column_once
from perkmill.plans.sizing import repartition_if_small

# All event fields are read as strings because the feed may quote numeric values.
EVENT_SCHEMA = """
    uuid string, dateAction string, eventDate string, subjectId string, subjectTitle string,
    dataTypeChanged string, entityType string, actionType string, entityId string,
    studentIin string, createdAt string, updatedAt string, oldValue string, newValue string"""

FEED_ORDER = ("fetched_at", "page_id", "event_pos")
IS_CHANGE = "actiontype IN ('created', 'updated', 'deleted')"
IS_EVERYDAY_GRADE = (
    "datatypechanged = 'student_mark_formatted_score' AND actiontype = 'created'"
)
LOOKBACK_DAYS = 2
IS_LATE = f"action_day < date_sub(to_date(fetched_at), {LOOKBACK_DAYS})"

_SCORE_KEY = "IF(datatypechanged = 'final_score', 'year_score', 'mark')"
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][-+]?\d+)?|[eE][-+]?\d+)"
_TEXT_FIELDS = (
    "subjecttitle",
    "datatypechanged",
    "entitytype",
    "actiontype",
    "entityid",
    "studentiin",
)


def read_events(pages: DataFrame) -> DataFrame:
    """Return one row per event from all readable pages, including duplicates."""
    return extract_events(parse_pages(pages))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add a ``readable`` flag and, for readable pages, ``items``: the elements as JSON strings.

    A readable body is a JSON array, or an object with an array under ``data``. A truncated page is
    rejected entirely, even if it starts with complete events.
    """
    body = F.col("body")
    for key in ("mark", "year_score"):
        # Quote fractional scores to preserve their formatting; the parser would turn 4.50 into 4.5.
        body = F.regexp_replace(
            body, rf'"{key}"\s*:\s*({_FLOAT_PATTERN})', f'"{key}":"$1"'
        )
    is_array = F.expr(r"startswith(trim(LEADING ' \t\r\n' FROM body), '[')")
    parsed = with_strict_json(
        repartition_if_small(pages), "bare", F.when(is_array, body), "array<string>"
    )
    parsed = with_strict_json(
        parsed, "keyed", F.when(~is_array, body), "struct<data: array<string>>"
    )
    return parsed.selectExpr(
        "* EXCEPT (bare, keyed)",
        "coalesce(bare.value, keyed.value.data) AS items",
        "items IS NOT NULL AS readable",
    )


def extract_events(parsed_pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Explode parsed pages into typed events. Missing or unparseable fields are null.

    ``old_image`` and ``new_image`` are the before and after images as string maps, and
    ``old_score`` and ``new_score`` are their grades. With ``keep_pages``, a page without events
    produces one row with a null ``event_pos``; ``starts_page`` flags one row per page.
    """
    objects_sql = """filter(transform(items, (item, event_pos) -> struct(event_pos, item)),
                        entry -> startswith(entry.item, '{'))"""
    explode_fn = "posexplode_outer" if keep_pages else "posexplode"
    page_columns = ("page_id", "fetched_at", "readable")
    items = parsed_pages.selectExpr(
        *page_columns, f"{explode_fn}({objects_sql}) AS (nth, entry)"
    ).selectExpr(*page_columns, "coalesce(nth, 0) = 0 AS starts_page", "entry.*")
    typed_columns = {
        "mark_uuid": F.lower("event.uuid"),
        "dateaction": parse_instant("event.dateAction"),
        "createdat": parse_instant("event.createdAt"),
        "updatedat": parse_instant("event.updatedAt"),
        "eventdate": parse_date("event.eventDate"),
        "subjectid": parse_integer("event.subjectId", "bigint"),
        "old_image": _parse_row_image("event.oldValue"),
        "new_image": _parse_row_image("event.newValue"),
        **{name: F.expr(f"event.{name}") for name in _TEXT_FIELDS},
    }
    derived_columns = {
        "action_day": F.to_date(instant_to_ntz("dateaction")),
        "old_score": F.expr(f"old_image[{_SCORE_KEY}]"),
        "new_score": F.expr(f"new_image[{_SCORE_KEY}]"),
        "has_new_score": F.expr(f"map_contains_key(new_image, {_SCORE_KEY}) IS TRUE"),
    }
    parsed = with_column_once(items, "event", F.from_json("item", EVENT_SCHEMA))
    return (
        parsed.withColumns(typed_columns)
        .withColumns(derived_columns)
        .drop("item", "event")
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``mark_uuid`` and the SQL expressions ``columns`` for each uuid's first delivery."""
    projected = events.filter("mark_uuid IS NOT NULL").selectExpr(
        "mark_uuid", f"struct({', '.join(FEED_ORDER)}) AS _position", *columns
    )
    return first_per_key(projected, ["mark_uuid"], ["_position"]).drop("_position")


def _parse_row_image(column: str) -> Column:
    return F.expr(
        f"IF(startswith({column}, '{{'), from_json({column}, 'map<string, string>'), NULL)"
    )
