"""Wiki edit events: bronze, silver and gold streams, quarantine and edit reports."""
