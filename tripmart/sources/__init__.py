"""Raw files, the dataset manifest, the layered lake and landing."""
