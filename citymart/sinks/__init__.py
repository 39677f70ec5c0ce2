"""Output sinks: the landing zone and the warehouse tables."""
