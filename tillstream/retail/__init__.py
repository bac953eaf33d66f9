"""Jobs and reports over retail invoice lines."""
