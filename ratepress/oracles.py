"""SQL statements (DuckDB dialect) of the jobs that plain SQL can state.

Each statement reads views named `payloads`, `publishers` and `windows` and
returns the job's columns; the test suite compares every job with its
statement.  The statements live beside the code of their jobs.
"""

from ratepress.operators.stats import LANDING_LATENCY_SQL, RATE_REVISIONS_SQL
from ratepress.plans.reports import REPORT_JSON_RATE_SQL
from ratepress.plans.windows import LANDING_COVERAGE_SQL, PLAN_REQUESTS_SQL, REPORT_MONTHS_SQL
from ratepress.sources.landing import LATEST_LANDINGS_SQL, STATUS_GATE_SQL, USABLE_PAYLOADS_SQL
from ratepress.streaming.incremental import LATEST_RATES_SQL

ORACLE_SQL = {
    "report_months": REPORT_MONTHS_SQL,
    "plan_requests": PLAN_REQUESTS_SQL,
    "landing_coverage": LANDING_COVERAGE_SQL,
    "status_gate": STATUS_GATE_SQL,
    "latest_landings": LATEST_LANDINGS_SQL,
    "land_payloads": USABLE_PAYLOADS_SQL,
    "landing_latency": LANDING_LATENCY_SQL,
    "rate_revisions": RATE_REVISIONS_SQL,
    "stream_latest_rates": LATEST_RATES_SQL,
    "report_json_rate": REPORT_JSON_RATE_SQL,
}
