"""The queries and jobs of the lake.

* ``trips``, ``trips_sql``, ``trip_jobs`` -- raw trip feed, current trips, gold reports, silver jobs
* ``trip_csv``  -- uploaded trip CSV files: parsing, checks, quarantine, silver and CSV export
* ``texts``     -- landed texts, web pages and the crawl queue
* ``replies``   -- stored model replies to silver and gold, SQL over the lake
* ``insights``  -- analytics over extractions and human labels
* ``classify``  -- text classifiers trained on labels
* ``extraction`` -- documents through a language model into silver and gold
"""
