"""tripwright: a PySpark library that turns landed taxi-trip files into a tested star schema.

Layers:

* Bronze  - raw trip rows with row-level lineage, loaded re-runnably (``plans.bronze``).
* Silver  - typed, labelled, deduplicated trips; rejected rows kept with a reason (``plans.staging``,
  ``plans.silver``).
* Gold    - date, time, zone and code dimensions and the trip fact (``plans.gold``).

Column functions live in ``functions``, reusable DataFrame operators in ``operators``, table
reading and writing in ``sources``, and Structured Streaming variants in ``streaming``.
``jobs`` exposes every job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
