"""bizframe: business analytics jobs as Spark DataFrame plans.

Subpackages:

* ``functions`` -- scalar column expressions (parsing, text, money).
* ``operators`` -- reusable DataFrame -> DataFrame steps (cleaning, top-k,
  bands, audits, upserts, serial ids, profiles).
* ``sources`` -- reading and writing tables and delimited text.
* ``plans`` -- the analyses of the five workloads: shop, delivery network,
  supply chain, order export and music charts.
* ``streaming`` -- the same analyses kept current over streamed input.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
