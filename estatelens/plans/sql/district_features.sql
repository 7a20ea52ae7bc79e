{clean_districts}
