"""Rule names, outcome codes and defaults shared by every validation job."""

from __future__ import annotations

import datetime as _dt

# The five rule names a rule table may use; matching is exact and case-sensitive.
RULE_TRIGGER = "check_trigger_file"
RULE_DATA = "check_data_file"
RULE_HEADER = "check_header"
RULE_COUNT = "check_file_size"
RULE_MONTH = "check_invoice_month"
KNOWN_RULES = (RULE_TRIGGER, RULE_DATA, RULE_HEADER, RULE_COUNT, RULE_MONTH)
NAME_RULES = (RULE_TRIGGER, RULE_DATA)
CONTENT_RULES = (RULE_HEADER, RULE_COUNT)

# Outcome codes recorded in a finding's ``reason`` and the audit ``comments``.
NO_FOLDER = "NO_FOLDER"
NO_TRIGGER = "NO_TRIGGER"
BAD_PREFIX = "BAD_PREFIX"
BAD_DATE = "BAD_DATE"
BAD_EXTENSION = "BAD_EXTENSION"
NAME_OK = "NAME_OK"
DATA_FILES_OK = "DATA_FILES_OK"
NO_VALID_DATA = "NO_VALID_DATA"
BAD_HEADER = "BAD_HEADER"
NO_ROWS = "NO_ROWS"
HEADER_OK = "HEADER_OK"
NO_DATA_FILES = "NO_DATA_FILES"
NO_MANIFEST = "NO_MANIFEST"
NOT_IN_MANIFEST = "NOT_IN_MANIFEST"
BAD_MANIFEST_COUNT = "BAD_MANIFEST_COUNT"
COUNT_OK = "COUNT_OK"
COUNT_MISMATCH = "COUNT_MISMATCH"
MONTH_OK = "MONTH_OK"
MONTH_OUT_OF_RANGE = "MONTH_OUT_OF_RANGE"
BAD_INVOICE_DATE = "BAD_INVOICE_DATE"

# Audit result words.
PASS = "Pass"
FAIL = "Fail"

# A rule is active only when its flag is exactly this text.
ACTIVE_FLAG = "y"

# Folder that receives rejected files, as ``invalid-data/<folder>/<name>``.
QUARANTINE_ROOT = "invalid-data"

# Run date used when a feed has no batch date and the caller gives none.
DEFAULT_AS_OF = _dt.date(2024, 12, 31)
