"""DataFrame-to-DataFrame transforms: flow filters and lookups, rates, series, scoring, reports."""
