"""Sources and sinks: files, warehouse tables and topics."""
