"""DataFrame transformations shared by jobs and reports, independent of storage locations."""
