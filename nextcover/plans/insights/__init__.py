"""Reports on clients, products and volumes."""
