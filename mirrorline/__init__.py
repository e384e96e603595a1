"""mirrorline: Spark jobs that migrate an account database and keep a copy of it in sync.

The library reads raw extracts of three source tables (users, controllers and
user-controller assignments), cleans and deduplicates them, keeps references
valid, and mirrors the result into six keyed target tables, either as a
one-time strict migration or as a repeatable snapshot sync.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole run and the work
is spread over the cluster.

Layout:

* ``functions``  column expressions (cleaning, flags, roles, tags, keys)
* ``operators``  generic table operators (top-per-key, orphans, merge, checks)
* ``sources``    declared schemas, snapshot reading, landing and writing
* ``plans``      the user / company / controller / assignment jobs and views
* ``streaming``  continuous sync, streaming dedup and the run log
"""

__all__ = ["session", "spec"]
