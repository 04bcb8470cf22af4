"""IP addresses and the vendor's IP range table: lookups, traffic reports and audits."""
