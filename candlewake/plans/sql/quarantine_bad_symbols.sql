$failed_symbols
