"""Food-ordering star schema: tables, wide order table and reporting marts."""
