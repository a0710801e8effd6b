-- One row per distinct region, source and alias.
SELECT DISTINCT region_name, source, unnest(string_split(aliases, ';')) AS alias
FROM region_aliases
