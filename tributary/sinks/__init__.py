"""Writers: topics, archives, partitioned files, document collections, keyed and relational tables, CSV."""
