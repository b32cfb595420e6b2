"""Jobs that compose the operators: refreshes, reports and exports."""
