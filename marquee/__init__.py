"""marquee: a Spark-native star-schema warehouse for a film-rental business.

The library turns the raw operational tables of a rental shop (rentals,
payments, inventory, customers, films, staff, stores, ...) into a star schema
of calendar and flattened dimensions with dense surrogate keys, two
many-to-many bridges and two transaction facts.  Around that build it offers
source profiling, data-quality rules, column contracts, declared-constraint
audits, reconciliation with the source, business reports, incremental merges
of the change feeds and streaming rollups.

Every job is a function from DataFrames (or a source folder) to a DataFrame,
expressed with the DataFrame API so Catalyst and AQE plan it.
"""

from marquee.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
