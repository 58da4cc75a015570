from studytide.cli import main

raise SystemExit(main())
