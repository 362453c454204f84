"""DataFrame to DataFrame results over observations."""
