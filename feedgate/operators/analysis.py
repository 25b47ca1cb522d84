"""Reports on the landing zone, its configuration and the delivered records.

These answer the questions a data team asks around a validation run: which
feeds are ready, which files are stray or missing, whether the configuration
itself is sound, how records are distributed and repeated, and which records
may be handed over for ingestion.  All of them reuse the listing, manifest and
record operators, so they share one definition of a data file and a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate import codes
from feedgate.functions.dates import is_valid_date
from feedgate.operators.inventory import classified_objects, file_inventory
from feedgate.operators.joins import join_to_listing
from feedgate.operators.manifest import manifest_parse
from feedgate.operators.records import FILE_KEY, data_files, file_headers, file_lines, file_row_counts, records

# Outcome codes of the configuration checks, in the order they are listed.
NULL_BATCH_DATE = "NULL_BATCH_DATE"
BAD_INVOICE_MONTH = "BAD_INVOICE_MONTH"
PADDED_HEADERS = "PADDED_HEADERS"
EMPTY_HEADER_NAME = "EMPTY_HEADER_NAME"
HIDDEN_PREFIX = "HIDDEN_PREFIX"

# Outcome codes of the rule table checks, in the order they are listed.
FLAG_NOT_EXACT = "FLAG_NOT_EXACT"
FLAG_NULL = "FLAG_NULL"
UNKNOWN_RULE = "UNKNOWN_RULE"
NO_FEED = "NO_FEED"
REPEATED_RULE = "REPEATED_RULE"


def _issues(*checks: tuple[Column, str]) -> Column:
    """The codes whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in checks]),
        lambda x: x.isNotNull(),
    )


def _header_names(headers: Column) -> Column:
    return F.split(headers, "[|]")


def feed_readiness(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Per feed: its objects by kind, and whether a trigger and a data file are both present."""
    per_feed = classified_objects(feeds, objects).groupBy("subjob_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if("is_trigger").alias("triggers"),
        F.count_if("is_data").alias("data_files"),
        F.count_if(F.col("is_candidate") & ~F.col("is_data")).alias("other_candidates"),
        F.max("last_modified").alias("last_upload"),
    )
    zero = F.lit(0).cast("bigint")
    return feeds.select("subjob_id").join(per_feed, "subjob_id", "left").select(
        "subjob_id",
        F.coalesce("objects", zero).alias("objects"),
        F.coalesce("triggers", zero).alias("triggers"),
        F.coalesce("data_files", zero).alias("data_files"),
        F.coalesce("other_candidates", zero).alias("other_candidates"),
        ((F.coalesce("triggers", zero) >= 1) & (F.coalesce("data_files", zero) >= 1)).alias("ready"),
        "last_upload",
    )


def missing_deliveries(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest entries naming a file that is not in the feed's folder."""
    listed = file_inventory(feeds, objects).where(F.col("listing_error").isNull()).select(*FILE_KEY)
    return manifest_parse(feeds, objects, lines).join(listed, FILE_KEY, "left_anti").select(
        *FILE_KEY, "declared_cnt"
    )


def stray_objects(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Candidates that are not data files: temporary, hidden or foreign objects."""
    name = F.col("file_name")
    return (
        classified_objects(feeds, objects)
        .where(F.col("is_candidate") & ~F.col("is_data"))
        .select(
            "subjob_id",
            "file_name",
            (name.startswith("_") | name.startswith(".")).alias("hidden"),
            "size_bytes",
            "last_modified",
        )
    )


def unconfigured_folders(feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """Top-level folders of the bucket that no feed is configured for."""
    folder = F.substring_index(F.col("object_key"), "/", 1)
    return (
        objects.where(F.instr("object_key", "/") > 0)
        .select(folder.alias("folder"), "size_bytes")
        .join(feeds.select(F.col("source_folder").alias("folder")), "folder", "left_anti")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("total_bytes"))
    )


def rule_config_anomalies(feeds: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule rows that will not run as meant: inexact or missing flags, unknown names, no feed, repeats."""
    flag = F.col("active_flag")
    active = flag == F.lit(codes.ACTIVE_FLAG)
    repeated = (
        rules.where(active)
        .groupBy("subjob_id", "validation_rule")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("subjob_id", "validation_rule", F.lit(True).alias("repeated"))
    )
    configured = feeds.select("subjob_id", F.lit(True).alias("configured"))
    issues = _issues(
        (flag.isNotNull() & (flag != "y") & (flag != "n"), FLAG_NOT_EXACT),
        (flag.isNull(), FLAG_NULL),
        (~F.col("validation_rule").isin(*codes.KNOWN_RULES), UNKNOWN_RULE),
        (F.col("configured").isNull(), NO_FEED),
        (active & F.col("repeated").isNotNull(), REPEATED_RULE),
    )
    return (
        rules.join(configured, "subjob_id", "left")
        .join(repeated, ["subjob_id", "validation_rule"], "left")
        .select("subjob_id", "rule_id", "validation_rule", "active_flag", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def feed_config_validation(feeds: DataFrame) -> DataFrame:
    """Feeds whose configuration cannot be validated as written, with their issues."""
    headers = F.col("headers")
    prefix = F.col("source_prefix")
    issues = _issues(
        (F.col("batch_rundate").isNull(), NULL_BATCH_DATE),
        (~is_valid_date(F.col("invoice_month"), F.col("invoice_month_format")), BAD_INVOICE_MONTH),
        (headers != F.regexp_replace(headers, r"^\s+|\s+$", ""), PADDED_HEADERS),
        (F.exists(_header_names(headers), lambda n: n == F.lit("")), EMPTY_HEADER_NAME),
        (prefix.startswith("_") | prefix.startswith("."), HIDDEN_PREFIX),
    )
    return feeds.select("subjob_id", issues.alias("issues")).where(F.size("issues") > 0)


def record_volume_by_feed(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed: data files, their records and bytes, and how many hold no record."""
    sizes = data_files(feeds, objects).select(*FILE_KEY, "size_bytes")
    per_feed = (
        file_row_counts(feeds, objects, lines)
        .join(sizes, FILE_KEY)
        .groupBy("subjob_id")
        .agg(
            F.count(F.lit(1)).alias("data_files"),
            F.sum("row_cnt").alias("records"),
            F.sum("size_bytes").alias("bytes"),
            F.count_if(F.col("row_cnt") == 0).alias("empty_files"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return feeds.select("subjob_id").join(per_feed, "subjob_id", "left").select(
        "subjob_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("data_files", "records", "bytes", "empty_files")],
    )


def manifest_totals(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed with a manifest: declared against delivered records, and unmatched entries and files."""
    manifest = manifest_parse(feeds, objects, lines)
    counts = file_row_counts(feeds, objects, lines)
    listed = file_inventory(feeds, objects).where(F.col("listing_error").isNull()).select(*FILE_KEY)
    declared = manifest.join(listed.withColumn("delivered", F.lit(True)), FILE_KEY, "left").groupBy("subjob_id").agg(
        F.sum("declared_cnt").cast("bigint").alias("declared"),
        F.count_if(F.col("declared_cnt").isNull()).alias("bad_entries"),
        F.count_if(F.col("delivered").isNull()).alias("undelivered"),
    )
    delivered = (
        counts.join(manifest.select(*FILE_KEY, F.lit(True).alias("listed")), FILE_KEY, "left")
        .groupBy("subjob_id")
        .agg(
            F.sum("row_cnt").cast("bigint").alias("delivered"),
            F.count_if(F.col("listed").isNull()).alias("unlisted"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return declared.join(delivered, "subjob_id", "left").select(
        "subjob_id",
        "declared",
        "bad_entries",
        F.coalesce("delivered", zero).alias("delivered"),
        "undelivered",
        F.coalesce("unlisted", zero).alias("unlisted"),
    )


def record_count_outliers(feeds: DataFrame, objects: DataFrame, lines: DataFrame, k: float = 5.0) -> DataFrame:
    """Data files whose record count is more than ``k`` median absolute deviations from the median.

    Only feeds with at least five data files are judged.  Both medians are
    exact (the mean of the two middle values for an even count).
    """
    counts = file_row_counts(feeds, objects, lines)
    med = counts.groupBy("subjob_id").agg(
        F.median("row_cnt").cast("double").alias("med"), F.count(F.lit(1)).alias("files")
    ).where(F.col("files") >= 5)
    with_med = counts.join(med, "subjob_id")
    mad = with_med.groupBy("subjob_id").agg(
        F.median(F.abs(F.col("row_cnt") - F.col("med"))).cast("double").alias("mad")
    )
    dev = F.abs(F.col("row_cnt") - F.col("med"))
    return (
        with_med.join(mad, "subjob_id")
        .where(
            ((F.col("mad") > 0) & (dev > F.lit(k) * F.col("mad")))
            | ((F.col("mad") == 0) & (F.col("row_cnt") != F.col("med")))
        )
        .select(
            *FILE_KEY,
            "row_cnt",
            "med",
            "mad",
            F.when(F.col("mad") > 0, dev / F.col("mad")).cast("double").alias("score"),
        )
    )


def header_variants(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed: each delivered header, how many data files carry it and whether it is the expected one."""
    expected = feeds.select("subjob_id", "headers")
    return (
        file_headers(feeds, objects, lines)
        .groupBy("subjob_id", "header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min_by("raw_line", "file_name").alias("raw_example"),
        )
        .join(expected, "subjob_id")
        .select(
            "subjob_id",
            "header",
            "files",
            F.coalesce(F.col("header") == F.col("headers"), F.lit(False)).alias("matches"),
            "raw_example",
        )
    )


def content_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent 64-bit fingerprints of its (line_no, line) pairs.

    The fingerprints are XORs of per-line hashes, so they are computed with one
    partial aggregation and never gather a file's lines into one place.
    """
    text = file_lines(files, lines)
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.lit("\u0001"), F.col("line_no"))
    return text.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(h1).alias("fp1"),
        F.bit_xor(h2).alias("fp2"),
        F.sum(F.length("line").cast("bigint")).alias("chars"),
    )


def duplicate_deliveries(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Data files of a feed whose content equals another's delivered under a different name."""
    files = data_files(feeds, objects).where(F.col("size_bytes") > 0)
    prints = content_fingerprints(files, lines)
    key = ["subjob_id", "line_count", "fp1", "fp2", "chars"]
    groups = (
        prints.groupBy(*key)
        .agg(F.min("file_name").alias("group_first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return prints.join(groups, key).select(*FILE_KEY, "group_first", "copies")


def feed_records(feeds: DataFrame, objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of every data file: subjob_id, file_name, record_no, fields."""
    return records(file_lines(data_files(feeds, objects), lines))


def duplicate_records(recs: DataFrame) -> DataFrame:
    """Records that occur more than once in the same file."""
    return (
        recs.groupBy(*FILE_KEY, "fields")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("record_no").alias("first_record_no"))
        .where(F.col("occurrences") > 1)
        .select(*FILE_KEY, "first_record_no", "occurrences")
    )


def ragged_records(feeds: DataFrame, recs: DataFrame) -> DataFrame:
    """Records whose field count differs from the number of expected columns."""
    expected = feeds.select("subjob_id", F.size(_header_names(F.col("headers"))).alias("expected"))
    return (
        recs.join(expected, "subjob_id")
        .select(*FILE_KEY, "record_no", F.size("fields").alias("field_count"), "expected")
        .where(F.col("field_count") != F.col("expected"))
    )


def approx_distinct_records_per_feed(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record count and a HyperLogLog++ estimate of distinct records per feed."""
    return recs.groupBy("subjob_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.to_json("fields"), rsd).cast("double").alias("distinct_est"),
    )


def approx_records_per_file_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of records per data file, per feed."""
    q = F.percentile_approx("row_cnt", [0.5, 0.95], accuracy)
    return counts.groupBy("subjob_id").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "subjob_id",
        "files",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
    )


def bind_fields(fields: Column, headers: Column) -> Column:
    """A map from each expected column name to the field at its position.

    Missing fields map to null and extra fields are dropped; a name repeated
    in the header keeps its first position.
    """
    return _bound(fields, F.array_distinct(_header_names(headers)), _first_positions(headers))


def _first_positions(headers: Column) -> Column:
    """Where each distinct name of the headers stands first, from 0."""
    names = _header_names(headers)
    return F.transform(F.array_distinct(names), lambda name: (F.array_position(names, name) - 1).cast("int"))


def _bound(fields: Column, names: Column, positions: Column) -> Column:
    return F.map_from_arrays(names, F.transform(positions, lambda at: F.get(fields, at)))


def accepted_files(feeds: DataFrame, objects: DataFrame, findings: DataFrame) -> DataFrame:
    """The data files, as in ``data_files``, that passed validation.

    A file is ready when its feed has no failed rule among ``findings`` (the
    output of ``validate_feeds``) and none of its own findings failed.
    """
    # A feed failed when some reached rule failed: a rule with no passing finding.
    verdict = findings.groupBy("subjob_id", "rule_id").agg(F.max(F.col("passed").cast("int")).alias("ok"))
    stopped = verdict.where(F.col("ok") == 0).select("subjob_id").distinct()
    bad_files = findings.where(~F.col("passed") & F.col("file_name").isNotNull()).select(*FILE_KEY).distinct()
    return data_files(feeds, objects).join(stopped, "subjob_id", "left_anti").join(bad_files, FILE_KEY, "left_anti")


def ingest_ready_records(
    feeds: DataFrame, accepted: DataFrame, lines: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Records of the ``accepted`` files, bound to their feed's column names.

    Only the text of these files is parsed.  Records are dealt by file, so that a feed gets
    few output files and a hot feed many tasks; names are bound after that, as they would
    be shuffled with every record.  ``blocks``: the ``record_blocks`` of these files, if known.
    """
    recs = records(file_lines(accepted, lines), blocks).hint("rebalance", *FILE_KEY)
    names = F.array_distinct(_header_names(F.col("headers")))
    columns = feeds.select("subjob_id", names.alias("names"), _first_positions(F.col("headers")).alias("positions"))
    return join_to_listing(recs, columns, "subjob_id").select(
        *FILE_KEY, "record_no", _bound(F.col("fields"), F.col("names"), F.col("positions")).alias("fields")
    )
