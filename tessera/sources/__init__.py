"""Readers and writers: declared input schemas, delimited and ORC dumps, image folders,
bucketed catalogue tables with statistics, and embedding and prediction sinks."""
