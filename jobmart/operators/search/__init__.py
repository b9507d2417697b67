"""Top-k similarity search that avoids scoring every query against every item.

Queries have a ``query`` key and items an ``id``. A search returns ``query``, ``id``, ``score`` and
``rank``, ordered by descending score, with ties broken by the smallest id.

Spark partitions the items into ``shards`` of bounded size and routes the queries to them. A task indexes its
shard once and streams any number of queries through it. A query's current k-th best match is its *threshold*
(the ``bar`` column), which is passed to subsequent shards to prune candidates that cannot beat it.

``sparse`` searches term lists using ``postings``, and ``dense`` searches embeddings using ``cells``.
"""
