"""reelrank: recommendation analytics on Spark DataFrames.

The library turns tables of user-movie interactions into train/test splits,
item and user similarities, top-N recommendations (implicit item-based,
explicit item-based and user-based collaborative filtering), offline ranking
reports, and factorization-machine classifiers.  Every operator is a plain
function from DataFrames to DataFrames built on Spark SQL functions, so that
Catalyst can prune, push down and plan the work.

Sub-packages:

* ``sources``   - typed table readers and raw text-line parsers
* ``functions`` - reusable column expressions (splits, vectors, FM algebra)
* ``operators`` - the relational building blocks (pairs, similarity, scoring,
                  ranking, metrics, factorization machines, upserts)
* ``plans``     - end-to-end jobs that read a folder of tables
* ``streaming`` - Structured Streaming jobs for continuously arriving data
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
