"""tidewater: turn messy insurance landing files into trusted, governed Spark tables.

The library is a set of DataFrame -> DataFrame transforms:

* ``sources``   read landed files (CSV, NDJSON, ORC, Parquet, Avro, XML) with lineage
* ``functions`` column-level repair, validation, derivation and masking rules
* ``operators`` reusable relational building blocks (latest-per-key, upsert, checks)
* ``plans``     the layered jobs: silver/gold ("repair" profile), validated/curated
                ("validate" profile), quality reports, KPIs, governed views, features
* ``streaming`` Structured Streaming jobs that keep the layers current
"""

__version__ = "0.1.0"
