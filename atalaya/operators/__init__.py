"""DataFrame-to-DataFrame operators: feed normalisation, warehouse KPIs, activity,
quality checks, dashboard metrics and approximate summaries."""
