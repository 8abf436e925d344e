"""Keep per-customer attributes in sync between analytical tables and a CRM.

The library builds a profile per customer from warehouse tables, detects which
profile rows differ from the snapshot of what the CRM holds, logs and delivers
those changes as capped JSON batches, and advances the snapshot.  Every step is
a DataFrame operator, so the whole run is planned and executed by Spark.

Subpackages:

* ``functions``  column expressions (flag to text, validity-bound parsing, ...)
* ``sources``    declared schemas, table reads, folder-backed tables, CSV, CRM transport
* ``operators``  keyed DataFrame operators (duplicates, latest row, batches, reshaping)
* ``plans``      the profile, change, report and sync jobs built from them
* ``streaming``  the same state maintained incrementally with Structured Streaming
"""

PROFILE_COLUMNS = (
    "wallet_username",
    "bonuses_not_allowed",
    "has_reached_any_limit",
    "number_of_unclaimed_active_bonuses",
    "group_type",
)
"""The profile key followed by its four attributes, in delivery order."""

PROFILE_KEY = "wallet_username"
