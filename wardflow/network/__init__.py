"""Network analyses of the event log: resource handovers and patient contacts."""
