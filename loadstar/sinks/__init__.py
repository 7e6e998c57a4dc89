"""Writers: versioned lake tables, object stores, file exports and JDBC targets."""
