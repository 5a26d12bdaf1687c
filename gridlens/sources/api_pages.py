"""Landed API responses: choosing the counted pages and unnesting their records.

A paging client lands every response it receives: retries of the same page,
rate-limit errors without the ``response`` envelope, and a final empty page.
Per request (equal ``request_params``) only the latest successful response
counts; the others are listed by :func:`rejected_responses`.  The chosen ids are
found on the small (id, params, time) projection, so the large bodies are read
only once, for the pages that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.schemas import DATA_PAGE_BODY, FACET_PAGE_BODY

DATA_ROUTE = "total-energy/data"
FACET_ROUTE = "international/facet/productId"

# Fields of a total-energy record and the column each becomes.
DATA_FIELDS = {
    "period": "period",
    "msn": "msn",
    "seriesDescription": "series_description",
    "value": "value",
    "unit": "unit",
}


def _latest(df: DataFrame) -> F.Column:
    """The response id with the latest landing; ties go to the larger id."""
    return F.max_by("response_id", F.struct("fetched_at", "response_id"))


def counted_responses(responses: DataFrame, route: str = DATA_ROUTE) -> DataFrame:
    """Responses of ``route`` that count: per request, the latest with HTTP status 200."""
    ok = responses.where((F.col("route") == route) & (F.col("http_status") == 200))
    chosen = ok.groupBy("request_params").agg(_latest(ok).alias("response_id"))
    return ok.join(chosen.select("response_id"), "response_id", "left_semi")


def page_records(responses: DataFrame, route: str = DATA_ROUTE) -> DataFrame:
    """One row per element of ``response.data`` of the counted responses.

    Columns: response_id, position (index in the array from 0), then the record's
    fields as text (null when absent or null).
    """
    counted = counted_responses(responses, route)
    data = F.from_json("body", DATA_PAGE_BODY)["response"]["data"]
    exploded = counted.select("response_id", F.posexplode(data).alias("position", "rec"))
    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        *[F.try_element_at("rec", F.lit(field)).alias(name) for field, name in DATA_FIELDS.items()],
    )


def rejected_responses(responses: DataFrame, route: str = DATA_ROUTE) -> DataFrame:
    """Responses of ``route`` that add no records, with the reason.

    Reasons: a status other than 200, a superseded landing of the same request,
    or a body without a ``response.data`` array.
    """
    routed = responses.where(F.col("route") == route)
    counted = counted_responses(responses, route).select("response_id", F.lit(True).alias("_counted"))
    data = F.from_json("body", DATA_PAGE_BODY)["response"]["data"]
    checked = routed.join(counted, "response_id", "left").select(
        "response_id", "request_params", "fetched_at", "http_status",
        F.when(F.col("http_status") != 200,
               F.format_string("http status %d", F.col("http_status")))
         .when(F.col("_counted").isNull(), F.lit("superseded by a later landing"))
         .when(data.isNull(), F.lit("no response.data array"))
         .alias("reason"),
    )
    return checked.where(F.col("reason").isNotNull())


def facet_catalog(responses: DataFrame, route: str = FACET_ROUTE) -> DataFrame:
    """One row per facet of every successful catalog response, in array order."""
    ok = responses.where((F.col("route") == route) & (F.col("http_status") == 200))
    facets = F.from_json("body", FACET_PAGE_BODY)["response"]["facets"]
    exploded = ok.select("response_id", "fetched_at", F.posexplode(facets).alias("position", "f"))
    return exploded.select(
        "response_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.try_element_at("f", F.lit("id")).alias("id"),
        F.try_element_at("f", F.lit("name")).alias("name"),
    )


def latest_facet_catalog(responses: DataFrame, route: str = FACET_ROUTE) -> DataFrame:
    """Facets of the single latest successful catalog response, in array order."""
    ok = responses.where((F.col("route") == route) & (F.col("http_status") == 200))
    chosen = ok.agg(_latest(ok).alias("response_id"))
    catalog = facet_catalog(responses.join(chosen, "response_id", "left_semi"), route)
    return catalog
