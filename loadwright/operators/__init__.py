"""DataFrame -> DataFrame operators driven by a contract."""
