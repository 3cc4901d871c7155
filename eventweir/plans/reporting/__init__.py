"""Historical KPIs and SQL for analysts."""
