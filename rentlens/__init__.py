"""rentlens: housing-market analytics on Spark.

Turns raw rental-listing scrapes, rent survey exports, OCR'd monthly price
reports and map boundaries into typed tables, and computes regional rents,
price trends, spatial listing counts and rating models as DataFrame jobs.

Layout:

* ``rentlens.functions``  column expressions that parse the text cells
  (prices, percentages, file-name months, survey years).
* ``rentlens.sources``    readers and writers for the file formats the raw
  data arrives in, plus table access and working-folder helpers.
* ``rentlens.operators``  reusable DataFrame operators: cleaning, crosswalk
  joins, point-in-polygon joins, statistics, ordering, models.
* ``rentlens.plans``      the jobs themselves, each a function
  ``(spark, data_dir) -> DataFrame`` over the input tables.
* ``rentlens.streaming``  incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
