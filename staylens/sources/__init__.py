"""Readers and writers: tables, delimited text, Avro, folder trees and topic records."""
