"""Jobs and reports over the landed tables.

Each public function named after a report or job takes ``(spark, tables_dir)``,
reads ``<tables_dir>/<table>.parquet`` and returns a DataFrame. Jobs that write
tables put them in a fresh run folder under the session's checkpoint folder and
return what they wrote, read back. The ``*_SQL`` constants state the same
results in plain SQL over tables of the same names; the tests compare the two.
"""

import pkgutil


def statement(name: str) -> str:
    """Text of an ``.sql`` file of this package; works from a zip archive too."""
    return pkgutil.get_data(__name__, name).decode()
