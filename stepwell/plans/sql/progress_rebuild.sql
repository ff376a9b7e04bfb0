${stream_progress}
