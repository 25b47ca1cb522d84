"""The landing-zone checks and reports stated as plain SQL over the raw tables.

Each constant is one standalone statement (ANSI SQL as DuckDB runs it) over
``feed_config``, ``validation_rules``, ``landing_objects`` and
``object_lines`` that says what the matching function of
:mod:`feedgate.operators` returns.  The tests run both and compare.
"""

from __future__ import annotations

# Objects directly in each feed's folder (no markers, no sub-folders).
_LISTED = r"""
listed AS (
    SELECT f.subjob_id, o.object_key,
        substr(o.object_key, length(f.source_folder) + 2) AS file_name,
        o.size_bytes, o.last_modified
    FROM feed_config f
    JOIN landing_objects o ON starts_with(o.object_key, f.source_folder || '/')
    WHERE length(o.object_key) > length(f.source_folder) + 1
      AND strpos(substr(o.object_key, length(f.source_folder) + 2), '/') = 0
)"""

# Listed objects labelled trigger / candidate / data file.
_LABELLED = r"""
labelled AS (
    SELECT l.*,
        ends_with(l.file_name, f.trigger_extension) AS is_trigger,
        NOT ends_with(l.file_name, f.trigger_extension) AS is_candidate,
        NOT ends_with(l.file_name, f.trigger_extension) AND ends_with(l.file_name, f.source_extension) AS is_data
    FROM listed l JOIN feed_config f USING (subjob_id)
)"""

# Date patterns of file names: width, strptime format and digit layout.
_PATTERNS = r"""
patterns AS (
    SELECT * FROM (VALUES
        ('yyyyMMdd', 8, '^[0-9]{8}$'),
        ('yyyy-MM-dd', 10, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'),
        ('ddMMyyyy', 8, '^[0-9]{8}$'),
        ('yyyyMMddHHmmss', 14, '^[0-9]{14}$')
    ) AS t(date_format, width, layout)
)"""


def _valid(text: str) -> str:
    """SQL truth of ``text`` being a real date or time in the feed's ``p.date_format``."""
    parsed = (
        f"CASE p.date_format WHEN 'yyyyMMdd' THEN try_strptime({text}, '%Y%m%d') "
        f"WHEN 'yyyy-MM-dd' THEN try_strptime({text}, '%Y-%m-%d') "
        f"WHEN 'ddMMyyyy' THEN try_strptime({text}, '%d%m%Y') "
        f"WHEN 'yyyyMMddHHmmss' THEN try_strptime({text}, '%Y%m%d%H%M%S') END"
    )
    return f"coalesce(regexp_matches({text}, p.layout) AND ({parsed}) IS NOT NULL, false)"


_DATA_SLICE = "substr(c.file_name, length(f.source_prefix) + 2, p.width)"
_TRIGGER_SLICE = "substr(t.file_name, length(f.trigger_prefix) + 2, p.width)"

# Name check of every candidate against a feed's prefix, date and extension.
_NAMED = f"""
named AS (
    SELECT c.subjob_id, c.file_name,
        substr(c.file_name, length(f.source_prefix) + 2, p.width) AS date_text,
        {_valid(_DATA_SLICE)} AS is_valid,
        CASE
            WHEN NOT starts_with(c.file_name, f.source_prefix) THEN 'BAD_PREFIX'
            WHEN NOT {_valid(_DATA_SLICE)} THEN 'BAD_DATE'
            WHEN substr(c.file_name, length(f.source_prefix) + 2 + p.width) <> f.source_extension THEN 'BAD_EXTENSION'
            ELSE 'NAME_OK'
        END AS reason
    FROM labelled c
    JOIN feed_config f USING (subjob_id)
    JOIN patterns p ON p.date_format = f.date_format
    WHERE c.is_candidate
)"""

FILE_INVENTORY = f"""
WITH {_LISTED}
SELECT subjob_id, object_key, file_name, size_bytes, last_modified, CAST(NULL AS VARCHAR) AS listing_error FROM listed
UNION ALL
SELECT subjob_id, NULL, NULL, NULL, NULL, 'NO_FOLDER' FROM feed_config
WHERE subjob_id NOT IN (SELECT subjob_id FROM listed)
"""

CLASSIFY_FILES = f"""
WITH {_LISTED}, {_LABELLED}
SELECT subjob_id, file_name, is_trigger, is_candidate, is_data,
    row_number() OVER (PARTITION BY subjob_id, is_trigger ORDER BY file_name) AS name_rank
FROM labelled
"""

VALIDATE_DATES = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS}, {_NAMED}
SELECT subjob_id, file_name, date_text, is_valid FROM named
"""

CHECK_FILE_NAMES = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS}, {_NAMED}
SELECT subjob_id, file_name, reason = 'NAME_OK' AS passed, reason FROM named
"""

CHECK_DATA_FILES = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS}, {_NAMED}
SELECT subjob_id, NULL AS file_name, false AS passed, 'NO_FOLDER' AS reason FROM feed_config
WHERE subjob_id NOT IN (SELECT subjob_id FROM listed)
UNION ALL
SELECT subjob_id, file_name, false, reason FROM named WHERE reason <> 'NAME_OK'
UNION ALL
SELECT f.subjob_id, NULL, bool_or(n.reason = 'NAME_OK') IS TRUE,
    CASE WHEN bool_or(n.reason = 'NAME_OK') IS TRUE THEN 'DATA_FILES_OK' ELSE 'NO_VALID_DATA' END
FROM feed_config f LEFT JOIN named n USING (subjob_id)
WHERE f.subjob_id IN (SELECT subjob_id FROM listed)
GROUP BY f.subjob_id
"""

CHECK_TRIGGER_FILE = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS},
first_trigger AS (
    SELECT subjob_id, min(file_name) AS file_name FROM labelled WHERE is_trigger GROUP BY subjob_id
),
checked AS (
    SELECT t.subjob_id, t.file_name,
        CASE
            WHEN NOT starts_with(t.file_name, f.trigger_prefix) THEN 'BAD_PREFIX'
            WHEN NOT {_valid(_TRIGGER_SLICE)} THEN 'BAD_DATE'
            WHEN substr(t.file_name, length(f.trigger_prefix) + 2 + p.width) <> f.trigger_extension THEN 'BAD_EXTENSION'
            ELSE 'NAME_OK'
        END AS reason
    FROM first_trigger t JOIN feed_config f USING (subjob_id) JOIN patterns p ON p.date_format = f.date_format
)
SELECT f.subjob_id, c.file_name,
    coalesce(c.reason, '') = 'NAME_OK' AS passed,
    CASE
        WHEN f.subjob_id NOT IN (SELECT subjob_id FROM listed) THEN 'NO_FOLDER'
        WHEN c.reason IS NULL THEN 'NO_TRIGGER'
        ELSE c.reason
    END AS reason
FROM feed_config f LEFT JOIN checked c USING (subjob_id)
"""

FEED_READINESS = f"""
WITH {_LISTED}, {_LABELLED}
SELECT f.subjob_id,
    count(l.object_key) AS objects,
    count(*) FILTER (WHERE l.is_trigger) AS triggers,
    count(*) FILTER (WHERE l.is_data) AS data_files,
    count(*) FILTER (WHERE l.is_candidate AND NOT l.is_data) AS other_candidates,
    count(*) FILTER (WHERE l.is_trigger) >= 1 AND count(*) FILTER (WHERE l.is_data) >= 1 AS ready,
    max(l.last_modified) AS last_upload
FROM feed_config f LEFT JOIN labelled l USING (subjob_id)
GROUP BY f.subjob_id
"""

STRAY_OBJECTS = f"""
WITH {_LISTED}, {_LABELLED}
SELECT subjob_id, file_name, starts_with(file_name, '_') OR starts_with(file_name, '.') AS hidden,
    size_bytes, last_modified
FROM labelled WHERE is_candidate AND NOT is_data
"""

UNCONFIGURED_FOLDERS = r"""
SELECT split_part(object_key, '/', 1) AS folder, count(*) AS objects, sum(size_bytes) AS total_bytes
FROM landing_objects
WHERE strpos(object_key, '/') > 0
  AND split_part(object_key, '/', 1) NOT IN (SELECT source_folder FROM feed_config)
GROUP BY 1
"""

ACTIVE_RULES = r"""
SELECT r.subjob_id, r.rule_id, r.validation_rule,
    row_number() OVER (PARTITION BY r.subjob_id ORDER BY r.rule_id) AS position
FROM validation_rules r
WHERE r.active_flag = 'y' AND r.subjob_id IN (SELECT subjob_id FROM feed_config)
"""

RULE_CONFIG_ANOMALIES = r"""
WITH flagged AS (
    SELECT r.subjob_id, r.rule_id, r.validation_rule, r.active_flag,
        list_filter([
            CASE WHEN r.active_flag IS NOT NULL AND r.active_flag NOT IN ('y', 'n') THEN 'FLAG_NOT_EXACT' END,
            CASE WHEN r.active_flag IS NULL THEN 'FLAG_NULL' END,
            CASE WHEN r.validation_rule NOT IN ('check_trigger_file', 'check_data_file', 'check_header',
                                                'check_file_size', 'check_invoice_month') THEN 'UNKNOWN_RULE' END,
            CASE WHEN r.subjob_id NOT IN (SELECT subjob_id FROM feed_config) THEN 'NO_FEED' END,
            CASE WHEN r.active_flag = 'y' AND EXISTS (
                SELECT 1 FROM validation_rules o
                WHERE o.subjob_id = r.subjob_id AND o.active_flag = 'y'
                  AND o.validation_rule = r.validation_rule AND o.rule_id <> r.rule_id) THEN 'REPEATED_RULE' END
        ], lambda x: x IS NOT NULL) AS issues
    FROM validation_rules r
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

FEED_CONFIG_VALIDATION = r"""
WITH flagged AS (
    SELECT subjob_id,
        list_filter([
            CASE WHEN batch_rundate IS NULL THEN 'NULL_BATCH_DATE' END,
            CASE WHEN invoice_month IS NULL
                   OR NOT regexp_matches(invoice_month, '^[0-9]{4}(0[1-9]|1[0-2])$') THEN 'BAD_INVOICE_MONTH' END,
            CASE WHEN headers <> regexp_replace(headers, '^\s+|\s+$', '', 'g') THEN 'PADDED_HEADERS' END,
            CASE WHEN list_contains(string_split(headers, '|'), '') THEN 'EMPTY_HEADER_NAME' END,
            CASE WHEN starts_with(source_prefix, '_') OR starts_with(source_prefix, '.') THEN 'HIDDEN_PREFIX' END
        ], lambda x: x IS NOT NULL) AS issues
    FROM feed_config
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

# Invoice month rule; the invoice month pattern is yyyyMM.
_INVOICE = r"""
inv AS (
    SELECT subjob_id, invoice_month_diff,
        coalesce(batch_rundate, DATE '2024-12-31') AS run_date,
        CASE WHEN regexp_matches(invoice_month, '^[0-9]{4}(0[1-9]|1[0-2])$')
             THEN CAST(substr(invoice_month, 1, 4) AS INTEGER) END AS inv_year,
        CASE WHEN regexp_matches(invoice_month, '^[0-9]{4}(0[1-9]|1[0-2])$')
             THEN CAST(substr(invoice_month, 5, 2) AS INTEGER) END AS inv_month
    FROM feed_config
)"""

CHECK_INVOICE_MONTH = f"""
WITH {_INVOICE},
gaps AS (SELECT *, CAST(month(run_date) - inv_month AS INTEGER) AS month_gap FROM inv)
SELECT subjob_id, month_gap, coalesce(month_gap = invoice_month_diff, false) AS passed,
    CASE WHEN month_gap IS NULL THEN 'BAD_INVOICE_DATE'
         WHEN month_gap = invoice_month_diff THEN 'MONTH_OK' ELSE 'MONTH_OUT_OF_RANGE' END AS reason
FROM gaps
"""

CHECK_INVOICE_MONTH_CALENDAR = f"""
WITH {_INVOICE},
gaps AS (
    SELECT *, CAST(12 * (year(run_date) - inv_year) + (month(run_date) - inv_month) AS INTEGER) AS month_gap FROM inv
)
SELECT subjob_id, month_gap, coalesce(month_gap = invoice_month_diff, false) AS passed,
    CASE WHEN month_gap IS NULL THEN 'BAD_INVOICE_DATE'
         WHEN month_gap = invoice_month_diff THEN 'MONTH_OK' ELSE 'MONTH_OUT_OF_RANGE' END AS reason
FROM gaps
"""

# Each feed's manifest: its last trigger by name, one row per declared file.
_MANIFEST = r"""
manifest_lines AS (
    SELECT t.subjob_id, t.file_name AS trigger_name, x.line_no,
        regexp_replace(x.line, '\r$', '') AS text
    FROM (SELECT subjob_id, max(file_name) AS file_name, arg_max(object_key, file_name) AS object_key
          FROM labelled WHERE is_trigger GROUP BY subjob_id) t
    JOIN object_lines x ON x.object_key = t.object_key
),
entries AS (
    SELECT subjob_id, trigger_name, line_no,
        split_part(text, '|', 1) AS file_name,
        CASE WHEN strpos(text, '|') > 0 AND regexp_matches(trim(split_part(text, '|', 2)), '^[+-]?[0-9]+$')
             THEN TRY_CAST(trim(split_part(text, '|', 2)) AS BIGINT) END AS declared_cnt
    FROM manifest_lines
    WHERE NOT regexp_matches(text, '^\s*$')
),
manifest AS (
    SELECT subjob_id, trigger_name, file_name, declared_cnt FROM (
        SELECT *, row_number() OVER (PARTITION BY subjob_id, file_name ORDER BY line_no DESC) AS pick FROM entries
    ) WHERE pick = 1
)"""

MANIFEST_PARSE = f"""
WITH {_LISTED}, {_LABELLED}, {_MANIFEST}
SELECT * FROM manifest
"""

MISSING_DELIVERIES = f"""
WITH {_LISTED}, {_LABELLED}, {_MANIFEST}
SELECT m.subjob_id, m.file_name, m.declared_cnt FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.subjob_id = m.subjob_id AND l.file_name = m.file_name)
"""


def _parsed(text: str) -> str:
    """SQL timestamp of ``text`` read with the feed's ``p.date_format``."""
    return (
        f"CASE p.date_format WHEN 'yyyyMMdd' THEN try_strptime({text}, '%Y%m%d') "
        f"WHEN 'yyyy-MM-dd' THEN try_strptime({text}, '%Y-%m-%d') "
        f"WHEN 'ddMMyyyy' THEN try_strptime({text}, '%d%m%Y') "
        f"WHEN 'yyyyMMddHHmmss' THEN try_strptime({text}, '%Y%m%d%H%M%S') END"
    )


# Well-dated data files with the date or time their name carries.
_DATED = f"""
dated AS (
    SELECT c.subjob_id, c.file_name, c.last_modified,
        CAST({_parsed(_DATA_SLICE)} AS TIMESTAMP) AS name_ts
    FROM labelled c
    JOIN feed_config f USING (subjob_id)
    JOIN patterns p ON p.date_format = f.date_format
    WHERE c.is_data AND {_valid(_DATA_SLICE)}
)"""

FILE_NAME_DATES = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS}, {_DATED}
SELECT subjob_id, file_name, name_ts, CAST(name_ts AS DATE) AS name_date FROM dated
"""

LATE_UPLOADS = f"""
WITH {_LISTED}, {_LABELLED}, {_PATTERNS}, {_DATED},
lags AS (
    SELECT *, CAST(trunc((epoch_us(CAST(timezone('UTC', last_modified) AS TIMESTAMP)) - epoch_us(name_ts))
                         / 3600000000.0) AS BIGINT) AS lag_hours_actual
    FROM dated
)
SELECT subjob_id, file_name, name_ts, last_modified, lag_hours_actual FROM lags WHERE lag_hours_actual > 48
"""
