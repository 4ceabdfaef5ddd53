"""ratepress: central-bank exchange-rate publications as Spark DataFrame jobs.

Landed HTTP responses (HTML, JSON, CSV and XLSX bodies) are turned into clean
daily USD/EUR quotes, dense calendar series and monthly reports.  Every step is
a function from DataFrames to a DataFrame, keyed by source, so one job serves
any number of banks, currencies and months.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "sinks", "streaming", "jobs"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value so Python workers need no install."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
