"""Jobs that compare, validate and watch tables, on Spark DataFrames.

Three families of work, all expressed with DataFrame operations so the data
stays distributed:

* reconciliation of an exported document collection with its warehouse
  replica, cell by cell (``dqkit.operators.reconcile``, ``dqkit.plans.reconcile``);
* validation of a table against rules stored as rows of a rule table
  (``dqkit.operators.catalogue``, ``dqkit.operators.checks``,
  ``dqkit.plans.validate``);
* alerting and analytics over the append-only difference and validation logs
  (``dqkit.operators.difflog``, ``dqkit.operators.results``).

Around them: profiles of replicas and exports (``dqkit.operators.profile``),
stream versions of the jobs (``dqkit.streaming``), and readers and writers
(``dqkit.sources``). The jobs over a folder of tables live in
``dqkit.plans.*_jobs``.
"""

__version__ = "0.1.0"
