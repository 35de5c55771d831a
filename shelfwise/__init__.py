"""shelfwise: inventory analytics for marketplace sellers, as Spark jobs.

Every job takes whole tables of all tenants at once and returns DataFrames;
nothing loops over tenants or rows on the driver. Sub-packages:

- ``sources``: typed readers for state tables, raw feeds and SKU uploads.
- ``functions``: column expressions shared by the operators (strip, number
  and date parsing, first/last-wins dedup).
- ``operators``: the business operators (listings, catalog, links, stock,
  sales, reports, data quality).
- ``plans``: multi-step jobs that read a table folder, run several operators
  and write the new state.
- ``streaming``: Structured Streaming versions of the feed-driven jobs.
"""

__version__ = "0.1.0"
