"""Lake, warehouse-table and message sources and sinks."""
