"""Jobs over a folder of tables: each reads its inputs, runs one plan and persists what it must."""
