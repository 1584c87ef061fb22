"""DataFrame operators: parsing, event time, windows, averages, ordering, lateness."""
