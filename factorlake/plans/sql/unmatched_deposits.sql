SELECT * FROM unmatched_dep
