"""Key and relationship discovery for tables without declared constraints."""
