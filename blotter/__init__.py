"""blotter: Spark-native analytics over geolocated police incident reports.

The package ingests two raw report extracts whose layouts have drifted,
enriches them with reverse-geocoded ZIP codes, median household incomes and
police stations, and answers questions about busy periods, time of day,
demographics in the richest and poorest areas, distances to stations and the
quality of the data itself.  Every analysis is a lazy DataFrame plan built
from Spark's public API, so Catalyst and the adaptive executor choose the
physical strategy.

Layout:

* ``functions``  Column -> Column expressions (date parsing, money text,
  day parts, descent labels, great-circle distance, predicates).
* ``operators``  DataFrame -> DataFrame building blocks (unions, lookup
  joins with size-checked broadcast and hot-key salting, ranking, profiles).
* ``sources``    declared schemas, readers, writers and the saved tables.
* ``plans``      the analyses themselves, one function per question.
* ``streaming``  the same analyses kept current over an arriving feed.
* ``jobs``       ``(spark, folder)`` entry points that read the tables of a
  folder and run one analysis each.
"""

__version__ = "0.1.0"
