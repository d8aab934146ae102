"""DataFrame-to-DataFrame operators: parsing and validation of deliveries,
ordered scans that stay parallel on hot keys, routing, the alert episode
replay, incident revisions, the stored-state merge, reports and
maintenance."""
