SELECT * FROM {{page_chains}}
