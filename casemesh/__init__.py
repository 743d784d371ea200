"""casemesh: consolidate mediation-case feeds into one case schema on Spark.

Three upstream feeds deliver dispute-mediation records in their own shapes:

* the mediation-committee feed (``case_source = 2``),
* the police-community feed (``case_source = 1``),
* exported petition sheets (``case_source = 7``).

casemesh maps them into four unified targets -- cases, people, logs and
participants -- with lookup joins, code mapping, time clean-up, age
derivation, personal-data protection, address resolution, and rerunnable
window loads and backfills.  Every job is a DataFrame transformation that
Catalyst plans and Spark runs in parallel; writing is a separate, staged
commit (see :mod:`casemesh.sinks.store`).
"""

__version__ = "0.1.0"
