$fetch_ranges
