"""Sources and sinks: pickup files, topics, keyed tables, saved models and exports."""
