"""ledgerlens: extract structured facts from annual-report filings with Spark.

Filings arrive as JSON records with one text field per report section. The
library splits sections into line passages, narrows them per extraction target
with a keyword gate and an embedding-similarity gate, asks a chat model about
the survivors, and resolves the replies into one value per filing and target
while keeping the analysis of every passage it consulted.

Every stage is a ``DataFrame -> DataFrame`` function over long tables, so the
whole corpus runs as a handful of Spark jobs.  Sub-packages:

* ``sources``   -- table readers, manifest resolution, JSON-lines scans, record checks
* ``functions`` -- column expressions (white space, terms, chunk order, cosine, ...)
* ``operators`` -- chunking, gates, TF-IDF, reply parsing and resolution, audits
* ``plans``     -- multi-stage jobs: requests, model calls, incremental upserts
* ``streaming`` -- Structured Streaming versions of reply resolution and ingest
* ``sinks``     -- CSV and text report writers
* ``models``    -- encoder and chat-client backends (offline and real)
* ``jobs``      -- one ``(spark, root)`` entry point per query over a table folder
"""

__version__ = "0.1.0"
