"""Write jobs and ready-made queries over a folder of raw trip files."""
