"""Inputs: landed members, XML, folders, ZIP archives, workbooks and JDBC."""
