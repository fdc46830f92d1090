"""Codes and defaults shared by the reports and the copy job.

The source system stores meanings as integer codes.  They are collected here,
named, so that a deployment with other codes can override them in one place.
"""

from datetime import timedelta

# Row validity flag used by every source table.
VALID = 1

# Outpatient codes: visit type 3 is excluded from the reports, registration
# flag 1 marks a new registration and confirmation status 2 means that a
# prescription was issued.
EXCLUDED_VISIT_TYPE = 3
NEW_REGISTRATION = 1
PRESCRIPTION_ISSUED = 2

# Patient document codes: type 16 is a discharge summary, status 2 is final.
DISCHARGE_SUMMARY_TYPE = 16
FINAL_STATUS = 2

# Catalog scope whose column lists the copy job uses.
SYNC_SCOPE = 100

# Default trailing window of the copy job.
DEFAULT_LOOKBACK = timedelta(minutes=10)

# Names of the two copy targets.
SYNC_TARGETS = ("target_a", "target_b")

# Source tables the copy job may read.
SOURCE_TABLES = ("visits", "visits_archive", "stays", "profiles", "requisitions", "patients")
