"""Declared schemas of the raw tables and of an object record.

Inference is never used: every raw input is read or parsed against these
declarations, so a changed API shows up as NULLs and audit failures rather
than as a silently different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 57 columns of an object record, in the order the raw objects table declares them.
OBJECT_FIELDS: list[tuple[str, str]] = [
    ("objectID", "bigint"), ("isHighlight", "boolean"), ("accessionNumber", "string"),
    ("accessionYear", "string"), ("isPublicDomain", "boolean"), ("primaryImage", "string"),
    ("primaryImageSmall", "string"), ("additionalImages", "string"), ("constituents", "string"),
    ("department", "string"), ("objectName", "string"), ("title", "string"),
    ("culture", "string"), ("period", "string"), ("dynasty", "string"), ("reign", "string"),
    ("portfolio", "string"), ("artistRole", "string"), ("artistPrefix", "string"),
    ("artistDisplayName", "string"), ("artistDisplayBio", "string"), ("artistSuffix", "string"),
    ("artistAlphaSort", "string"), ("artistNationality", "string"), ("artistBeginDate", "string"),
    ("artistEndDate", "string"), ("artistGender", "string"), ("artistWikidata_URL", "string"),
    ("artistULAN_URL", "string"), ("objectDate", "string"), ("objectBeginDate", "bigint"),
    ("objectEndDate", "bigint"), ("medium", "string"), ("dimensions", "string"),
    ("measurements", "string"), ("creditLine", "string"), ("geographyType", "string"),
    ("city", "string"), ("state", "string"), ("county", "string"), ("country", "string"),
    ("region", "string"), ("subregion", "string"), ("locale", "string"), ("locus", "string"),
    ("excavation", "string"), ("river", "string"), ("classification", "string"),
    ("rightsAndReproduction", "string"), ("linkResource", "string"), ("metadataDate", "string"),
    ("repository", "string"), ("objectURL", "string"), ("tags", "string"),
    ("objectWikidata_URL", "string"), ("isTimelineWork", "boolean"), ("GalleryNumber", "string"),
]

OBJECT_COLUMNS: list[str] = [name for name, _ in OBJECT_FIELDS]

# Fields that hold nested JSON (arrays of records) and stay JSON text in the raw table.
NESTED_JSON_COLUMNS = ("additionalImages", "constituents", "measurements", "tags")

_SPARK_TYPES = {"bigint": T.LongType(), "boolean": T.BooleanType(), "string": T.StringType()}

OBJECT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind]) for name, kind in OBJECT_FIELDS])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("departmentId", T.LongType()), T.StructField("displayName", T.StringType())])

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("object_ids", T.ArrayType(T.LongType()))])

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("listing_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("worker", T.StringType()),
    T.StructField("max_workers", T.IntegerType()), T.StructField("sample_size", T.LongType()),
    T.StructField("ids_requested", T.LongType()), T.StructField("notes", T.StringType())])

API_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("object_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("latency_ms", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType())])

RAW_SCHEMAS = {
    "departments": DEPARTMENTS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "objects": OBJECT_SCHEMA,
}

# Element schemas of the nested JSON arrays.  Ids are read as text, as the models expose them.
CONSTITUENT_ELEMENT = T.StructType([
    T.StructField("constituentID", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("constituentULAN_URL", T.StringType()),
    T.StructField("constituentWikidata_URL", T.StringType()), T.StructField("gender", T.StringType())])

MEASUREMENT_ELEMENT = T.StructType([
    T.StructField("elementName", T.StringType()), T.StructField("elementDescription", T.StringType()),
    T.StructField("elementMeasurements", T.StringType())])

MEASUREMENT_DIMENSIONS = T.StructType([
    T.StructField("Depth", T.StringType()), T.StructField("Height", T.StringType()),
    T.StructField("Width", T.StringType())])

TAG_ELEMENT = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("AAT_URL", T.StringType()),
    T.StructField("Wikidata_URL", T.StringType())])


def snake_case(name: str) -> str:
    """camelCase API names to the model's snake_case (``artistULAN_URL`` -> ``artist_ulan_url``)."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and (name[i - 1].islower() or
                                       (i + 1 < len(name) and name[i + 1].islower() and name[i - 1] != "_")):
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("__", "_")


# Model names that do not follow the snake_case rule; the misspelling is part of the published model.
MODEL_NAME_OVERRIDES = {"additionalImages": "addiational_image", "objectURL": "object_url",
                        "objectID": "object_id", "GalleryNumber": "gallery_number"}

# objects_base projects every object column except the two flattened into their own models.
OBJECTS_BASE_COLUMNS: list[tuple[str, str]] = [
    (name, MODEL_NAME_OVERRIDES.get(name, snake_case(name)))
    for name in OBJECT_COLUMNS if name not in ("constituents", "measurements")]
