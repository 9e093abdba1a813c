"""credere: credit-risk scoring and decisioning as composable Spark DataFrame operations.

The package is organised by what a data team does with loan data:

* ``credere.sources``    reading raw extracts, landing typed marts, exports and database I/O
* ``credere.functions``  column expressions and exact distributed quantiles
* ``credere.operators``  profiling, binning and weight of evidence, scorecards, metrics,
                         sampling, grades and decision policies, rule mining, models
* ``credere.plans``      end-to-end jobs over the raw tables, one function per job
* ``credere.streaming``  the stateless decision policy applied to a stream of records
"""

__version__ = "0.1.0"
